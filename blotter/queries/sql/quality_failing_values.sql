SELECT relation, check_name, column_name, value, occurrences AS "rows" FROM ${checked_values} WHERE caused > 0
