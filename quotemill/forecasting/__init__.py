"""Formula-based and LSTM price forecasts, and their evaluation."""
