SELECT * EXCLUDE (chart) FROM histogram_bins WHERE chart = 'wape'
