"""Table operators: parsing, activity, alerts, revenue, sales, search, ranking, graphs and sketches."""
