"""DataFrame -> DataFrame operators of the forecasting system."""
