"""Jobs that generate weekly forecasts, publish reports and plan inventory."""
