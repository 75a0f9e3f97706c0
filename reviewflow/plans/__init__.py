"""Jobs with inputs and outputs: reports, loads, store rewrites, ETL and monitoring runs."""
