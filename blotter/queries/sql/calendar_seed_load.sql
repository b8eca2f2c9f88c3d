SELECT * FROM ${calendar}
