WITH scores AS (
    SELECT top_chunk_score AS s, NOT golden.should_refuse AS y
    FROM assistant_requests
    WHERE golden.should_refuse IS NOT NULL AND top_chunk_score BETWEEN 0 AND 1
),
counts AS (
    SELECT
        threshold_pct,
        count(*) FILTER (y AND s >= threshold_pct / 100) AS tp,
        count(*) FILTER (NOT y AND s >= threshold_pct / 100) AS fp,
        count(*) FILTER (y AND s < threshold_pct / 100) AS fn,
        count(*) FILTER (NOT y AND s < threshold_pct / 100) AS tn
    FROM (SELECT unnest([10, 20, 30, 40, 50, 65]) AS threshold_pct)
    LEFT JOIN scores ON true
    GROUP BY threshold_pct
),
rates AS (
    SELECT
        *,
        (tp + tn) / greatest(tp + fp + fn + tn, 1) AS accuracy,
        tp / greatest(tp + fp, 1) AS precision,
        tp / greatest(tp + fn, 1) AS recall,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM counts
)
SELECT
    *,
    row_number() OVER (ORDER BY f1 DESC, threshold_pct DESC) = 1 AS is_best,
    (SELECT avg((sign(p.s - n.s) + 1) / 2) FROM scores p JOIN scores n ON p.y AND NOT n.y) AS auc,
    (
        SELECT avg(-ln(CASE WHEN y THEN c ELSE 1 - c END))
        FROM (SELECT y, least(greatest(s, 1e-15), 1 - 1e-15) AS c FROM scores)
    ) AS log_loss
FROM rates
