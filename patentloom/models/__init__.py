"""Models fitted on the register: classification, regression, clustering and record linkage."""
