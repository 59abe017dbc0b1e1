"""Impact of delays on service quality."""
