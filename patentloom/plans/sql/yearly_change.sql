SELECT this.year, this.total_patents, this.total_patents - previous.total_patents AS yoy_change
FROM report_years AS this
LEFT JOIN report_years AS previous ON previous.position = this.position - 1
