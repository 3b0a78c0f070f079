"""Query plans over DataFrames: loads, reports, ratings and recommendations."""
