"""labledger: Spark jobs for the records of a hands-on security training lab.

Instructors build attack scenarios, student groups attempt them as exercises on
lab machines, students hand in reports, the work is graded, students ask for an
early-finish bonus and instructors reserve labs.  This package loads and
validates those records in bulk, applies the grading, bonus and reservation
rules as set-based jobs, carries deletes through related tables and builds the
views and reports on top, all with the Spark DataFrame API.
"""

__all__ = ["model"]
