SELECT *, step = 1 AS afresh, TIMESTAMP 'infinity' AS cap FROM ${downloads}
