"""End-to-end jobs over a folder of input tables.

Every public function here takes ``(spark, data_dir)`` and returns a lazy
DataFrame; :mod:`rimon.plans.refresh` runs the whole monitoring refresh and
writes every stage.
"""
