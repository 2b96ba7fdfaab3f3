WITH scored AS (SELECT *, NULL AS period FROM {{labelled_scores}})
SELECT * EXCLUDE (period) FROM {{ranking_of_scored}}
