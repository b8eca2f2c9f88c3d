SELECT * FROM ${star}
