SELECT * EXCLUDE (failed) FROM checked_vendors WHERE len(failed) = 0
