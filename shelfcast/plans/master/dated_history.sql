-- The master's dated rows, each with the Sunday on or after its date.
SELECT *, week_end + (7 - isodow(week_end))::INT AS sunday FROM master_history WHERE week_end IS NOT NULL
