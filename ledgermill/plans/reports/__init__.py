"""The monthly reports, the amount-class reports, and the job that publishes them."""
