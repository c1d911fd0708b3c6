WITH entries AS (
    SELECT month, feature, '' AS category, value
    FROM (
        SELECT month, columns('^(gap_days|page_views|age|age_gap|achievement_rate|tenure_days|points)$')::DOUBLE
        FROM session_dataset
    ) UNPIVOT (value FOR feature IN (columns(* EXCLUDE month)))
    UNION ALL
    SELECT month, feature, category, vector[session_position]
    FROM (SELECT month, columns('^(views|dwell)_d')::DOUBLE[] FROM session_dataset)
         UNPIVOT (vector FOR feature IN (columns(* EXCLUDE month)))
    JOIN category_vocabulary ON depth::TEXT = feature[-1] AND session_position IS NOT NULL
), deciles AS (
    SELECT feature, category, list_distinct([ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)]) AS cuts
    FROM (
        SELECT feature, category, list(value ORDER BY value) AS ordered
        FROM entries WHERE month <= DATE '2020-06-01' GROUP BY ALL
    )
), binned AS (
    SELECT if(month > DATE '2020-06-01', month, NULL) AS month, feature, category, bin, count(*) AS sessions,
           greatest(avg((len([cut FOR cut IN cuts IF cut < value]) = bin)::INT), 0.0001) AS share
    FROM entries JOIN (SELECT *, unnest(range(len(cuts) + 1)) AS bin FROM deciles) USING (feature, category)
    GROUP BY ALL
)
SELECT later.month, feature, category, later.sessions, count(*)::INT AS bins,
       sum((later.share - baseline.share) * ln(later.share / baseline.share)) AS psi
FROM binned AS later JOIN binned AS baseline USING (feature, category, bin)
WHERE later.month IS NOT NULL AND baseline.month IS NULL
GROUP BY ALL
