"""Taxi-trip warehouse on Spark.

Delivered trip rows land as text (bronze), are typed and de-duplicated
(silver), and are modelled as a star schema (gold) that feeds the
dashboard reports.  Every operator is a ``DataFrame -> DataFrame``
function; the ``plans`` package strings them into load jobs and the
``streaming`` package runs the same logic continuously.
"""

__version__ = "0.1.0"
