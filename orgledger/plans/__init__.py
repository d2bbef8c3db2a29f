"""The reports and jobs.  Each report has a DataFrame-level function taking its inputs
and a ``build_<report>(spark, source_dir)`` entry point reading the source tables."""
