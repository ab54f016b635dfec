SELECT chart AS tier, * EXCLUDE (chart) FROM histogram_bins WHERE chart <> 'wape'
