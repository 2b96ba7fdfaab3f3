-- Walks each row of an enclosing table "inputs" down its model's trees, and decides on the score.
WITH RECURSIVE walk AS (
    SELECT model_name, row_id, tree_no, node_no
    FROM (SELECT DISTINCT model_name, row_id FROM inputs) JOIN model_nodes USING (model_name)
    WHERE node_no = 0
    UNION ALL
    SELECT model_name, row_id, tree_no, if(input_value < split_at, left_no, right_no)
    FROM walk JOIN model_nodes USING (model_name, tree_no, node_no) JOIN inputs USING (model_name, row_id, feature)
), terms AS (
    SELECT model_name, row_id, leaf_value AS term FROM walk JOIN model_nodes USING (model_name, tree_no, node_no)
    UNION ALL
    SELECT model_name, row_id, weight * input_value FROM inputs
)
SELECT model_name, row_id, base_margin + total AS margin, 1 / (1 + exp(-margin)) AS score,
       CASE WHEN score >= hard_block_threshold THEN 'blocked' WHEN score >= f2_threshold THEN 'flagged'
            ELSE 'legitimate' END AS decision
FROM (SELECT model_name, row_id, sum(term) AS total FROM terms GROUP BY ALL)
JOIN model_configs USING (model_name)
