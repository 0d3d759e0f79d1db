"""The shop's ten business reports, and the job that publishes them together."""
