SELECT * EXCLUDE (failed) FROM checked_products WHERE len(failed) = 0
