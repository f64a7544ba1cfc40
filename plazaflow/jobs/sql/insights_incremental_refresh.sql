WITH counted AS {{current_merged_rows}}
SELECT * FROM {{state_figures}}
