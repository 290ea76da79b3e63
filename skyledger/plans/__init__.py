"""The travel-booking warehouse: models, reports and analytics as DataFrame plans."""
