"""Graph construction and community detection for IPs, ads and identities."""
