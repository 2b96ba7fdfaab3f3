SELECT model_name, bool_or(qualifies) AS is_met,
       coalesce(max(p.threshold) FILTER (qualifies), 0.99) AS threshold,
       coalesce(min(p.recall) FILTER (qualifies), 0) AS recall,
       coalesce(min(p.threshold) FILTER (qualifies), 0.99) AS lowest_threshold,
       coalesce(max(p.recall) FILTER (qualifies), 0) AS lowest_recall
FROM (SELECT *, threshold <> 0.5 AND tp > 0 AND tp >= 4 * fp AS qualifies FROM {{tuning_points}}) p
GROUP BY model_name
