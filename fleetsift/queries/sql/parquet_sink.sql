SELECT "row" FROM enriched
