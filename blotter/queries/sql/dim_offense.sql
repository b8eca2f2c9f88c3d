SELECT DISTINCT offense_key, offense_category, offense_description FROM ${incidents}
