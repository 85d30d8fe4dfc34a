WITH merged AS {{bronze_merge_changes}}
SELECT * FROM (WITH tickets_noc AS (FROM merged) SELECT * FROM {{gold_decisions}})
