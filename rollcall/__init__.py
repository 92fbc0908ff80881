"""rollcall: school-data analytics as Spark DataFrame jobs.

Exports from school systems (rosters, classes, report grades, attendance,
standardised tests, writing assessments, national tests) arrive as raw,
text-typed tables.  The functions in :mod:`rollcall.operators` turn them into
typed, scored and summarised tables; :mod:`rollcall.plans` wires operators
into jobs that read a folder of tables and write their outputs;
:mod:`rollcall.sources` reads and writes the native file layouts and
:mod:`rollcall.streaming` ingests new export files incrementally.

Every operator is a pure ``DataFrame -> DataFrame`` transformation, so the
whole pipeline stays one lazy plan that Catalyst optimises.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
