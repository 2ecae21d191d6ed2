"""Models trained on valid trips: tariffs, trip duration, demand forecasting, zone clustering and anomaly detection."""
