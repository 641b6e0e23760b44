-- Silver weather after streaming every landed reading: the batch cleaner's result.
SELECT * FROM {clean_weather} AS w
