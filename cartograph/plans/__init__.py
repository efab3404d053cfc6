"""End-to-end jobs. Each job function takes a session and the folder holding the input tables
(plus keyword parameters) and returns its result as a DataFrame; jobs with artifacts also write them."""
