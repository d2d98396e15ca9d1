"""Roster reports for school offices and timetable planners."""
