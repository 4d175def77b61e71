"""Update tables incrementally as files and records arrive.

Each function processes all available data and returns, so it is safe to rerun at any time, including
after a crash. No watermarks are used: admissions can arrive years late and must never be dropped.
"""
