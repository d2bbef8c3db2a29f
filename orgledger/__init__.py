"""orgledger: organisation history, workforce analytics and compliance reporting on Spark.

The package keeps type-2 history of teams, areas, clusters and persons from repeated
full directory extracts, flattens nested member lists into headcount, role and tenure
reports, and links data-processing activities to their compliance documents, criteria
and owning teams.  Every report is a DataFrame plan made of built-in Spark functions.

Layout:

* ``sources``   reading extracts, the role dimension, staging, versioned stores and tables
* ``functions`` column expressions: JSON access, labels, clocks and version ids
* ``operators`` reusable DataFrame operators: list matching, member flattening, SCD2 steps
* ``plans``     the reports and jobs themselves, one ``build_*`` entry point per report
* ``streaming`` Structured Streaming versions of the history, answer and link jobs
"""

__version__ = "0.1.0"
