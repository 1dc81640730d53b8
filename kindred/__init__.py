"""kindred: find businesses that resemble an existing customer base, on Spark.

Link a seed list of customers to firmographic attributes, encode the attributes,
fit an isolation forest on the existing customers, score candidate businesses by
how customer-like they look, balance a training table with SMOTE and export a
standardised contact list. Every step is a DataFrame operator.
"""

__version__ = "0.1.0"
