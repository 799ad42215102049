"""Models of ride duration, demand, station usage and churn, trained on the cluster."""
