SELECT source_file, line_no, "row" FROM enriched
