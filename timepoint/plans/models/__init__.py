"""Prediction, clustering and timetable retiming."""
