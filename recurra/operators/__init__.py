"""Reusable table operators: first rows, cleaning checks, periods, calendars, sampling."""
