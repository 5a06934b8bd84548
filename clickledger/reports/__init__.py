"""Business reports on jobs, campaigns, companies, publishers and applicants."""
