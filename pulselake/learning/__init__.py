"""Models for imputation, forecasting and subject similarity on the health tables.

Supervised models train on rows before a cutoff and predict rows at or after it, whose labels are held out.
"""
