SELECT incident_id, offense_date FROM ${incidents} WHERE offense_date > DATE '2026-01-01'
