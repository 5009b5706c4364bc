WITH binned AS (SELECT net, floor(10 * mag + 0.5) AS bin FROM catalogue WHERE mag IS NOT NULL),
cutoffs AS (
    SELECT net, bin + 2 AS c FROM binned GROUP BY net, bin
    QUALIFY row_number() OVER (PARTITION BY net ORDER BY count(*) DESC, bin) = 1
)
SELECT b.net, count(*) AS event_count, c / 10 AS completeness_mag,
    count(*) FILTER (bin >= c) AS complete_count,
    if(complete_count >= 30, 10 * log10(exp(1)) / (avg(bin) FILTER (bin >= c) - c + 0.5), NULL)
        AS b_value,
    log10(nullif(complete_count, 0)) + b_value * completeness_mag AS a_value
FROM binned b JOIN cutoffs ON b.net IS NOT DISTINCT FROM cutoffs.net
GROUP BY b.net, c
