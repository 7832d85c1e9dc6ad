WITH counted AS (
    SELECT scope, least(floor((value - lo) / (hi - lo) * bins), bins - 1)::INTEGER AS bin, count(*) AS n
    FROM plotted_returns
    GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(bins))::INTEGER AS bin
    FROM (SELECT DISTINCT scope, bins, lo, (hi - lo) / bins AS width, size FROM plotted_returns)
)
SELECT scope, bin, lo + width * bin AS bin_start, lo + width * (bin + 1) AS bin_end, coalesce(n, 0) AS n,
       coalesce(n, 0) / (size * width) AS density
FROM grid LEFT JOIN counted USING (scope, bin)
