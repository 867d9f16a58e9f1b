"""Jobs and reports: raw -> star, star -> marts, checks, exports and loads."""
