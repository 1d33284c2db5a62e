"""Telemetry models fitted on the full training set using aggregations or MLlib.

``cleaned_df`` always holds cleaned readings without imputation: unmeasured wind values are null.
"""
