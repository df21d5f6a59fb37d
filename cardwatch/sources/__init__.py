"""Sources: landing-folder listings, delimited and workbook deliveries, staged input tables."""
