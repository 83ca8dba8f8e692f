SELECT * FROM {{fill_gaps}}
