WITH features AS MATERIALIZED (
    SELECT column_name AS feature, text, number, is_missing, transaction_dt < 13132800 AS is_train,
           date_trunc('week', TIMESTAMP '2017-11-30' + to_seconds(transaction_dt))::DATE AS week_start
    FROM {{snapshot_cells}}
    WHERE column_name NOT IN ('transaction_id', 'is_fraud', 'transaction_dt', 'tx_day_of_week', 'tx_day_of_month', 'tx_month')
), trained AS (
    SELECT feature, list_transform(range(1, 10), lambda k: numbers[(k * len(numbers) + 9) // 10]) AS edges, texts
    FROM (
        SELECT feature, list(number ORDER BY number) AS numbers, list(DISTINCT text) AS texts
        FROM features WHERE is_train AND NOT is_missing GROUP BY feature
    )
), binned AS MATERIALIZED (
    SELECT feature, week_start, is_train, is_missing,
           CASE WHEN is_missing THEN 'missing'
                WHEN text IS NULL THEN 'decile ' || coalesce(len(list_filter(edges, lambda edge: edge < number)), 0)
                WHEN list_contains(texts, text) THEN 'text ' || text
                ELSE 'other' END AS bin
    FROM features LEFT JOIN trained USING (feature)
), weeks AS (
    SELECT feature, week_start, count(*) AS n_total, count(*) FILTER (is_missing) AS n_missing FROM binned GROUP BY ALL
), bins AS (
    SELECT feature, bin, count(*) FILTER (is_train) / sum(count(*) FILTER (is_train)) OVER (PARTITION BY feature) AS share
    FROM binned GROUP BY feature, bin
), shares AS (
    SELECT *, greatest(coalesce(n, 0) / n_total, 0.0001) AS actual, greatest(share, 0.0001) AS expected
    FROM weeks JOIN bins USING (feature)
    LEFT JOIN (SELECT feature, week_start, bin, count(*) AS n FROM binned GROUP BY ALL) USING (feature, week_start, bin)
)
SELECT feature, week_start, n_total, n_missing,
       sum((actual - expected) * ln(actual / expected)) FILTER (feature IN (SELECT feature FROM trained)) AS psi
FROM shares GROUP BY feature, week_start, n_total, n_missing
