SELECT fact.* FROM ${incidents}
