-- Silver status after streaming every landed document: the batch cleaner's result.
SELECT * FROM {clean_status} AS s
