"""Timetable editions and their stops."""
