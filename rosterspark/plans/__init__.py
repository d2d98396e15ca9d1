"""Transform a delivery of extracts into the roster tables: Students, Staff, Family, Classes and Enrollments."""
