SELECT year, total_patents, 30 * total_patents // max(total_patents) OVER () AS bar_len FROM report_years
