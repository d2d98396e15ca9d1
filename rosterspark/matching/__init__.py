"""Record linkage and clustering for student registrations, households and sections."""
