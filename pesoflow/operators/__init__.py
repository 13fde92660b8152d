"""Table operators: DataFrame -> DataFrame functions that Catalyst plans as one job."""
