"""Models for imputing missing values and detecting anomalies that static rules miss.

All training is distributed. Only coefficients and a few aggregates are collected to the driver.
"""
