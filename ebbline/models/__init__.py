"""Churn and behavioural segmentation models, trained with MLlib on the jobs' output tables."""
