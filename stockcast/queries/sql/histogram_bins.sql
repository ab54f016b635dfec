-- The trend factors of each tier in 30 bins, and the backtest errors in 40.
WITH points AS (
    SELECT tier AS chart, 30 AS n_bins, trend_factor AS x FROM forecast_components
    UNION ALL
    SELECT 'wape', 40, wape FROM forecast_accuracy WHERE wape IS NOT NULL
), scales AS (
    SELECT chart, n_bins, min(x) - if(max(x) - min(x) < 1e-9, 0.5, 0) AS lo,
           (max(x) - min(x) + if(max(x) - min(x) < 1e-9, 1, 0)) / n_bins AS width
    FROM points
    GROUP BY chart, n_bins
), bins AS (
    SELECT *, CAST(unnest(range(n_bins)) AS INTEGER) AS bin_no FROM scales
), placed AS (
    SELECT chart, x, least(floor(round((x - lo) / width, 6)), n_bins - 1) AS bin_no
    FROM points JOIN scales USING (chart, n_bins)
)
SELECT chart, bins.bin_no, lo + bins.bin_no * width AS bin_low, lo + (bins.bin_no + 1) * width AS bin_high,
       count(x) AS n_products
FROM bins LEFT JOIN placed USING (chart, bin_no)
GROUP BY ALL
