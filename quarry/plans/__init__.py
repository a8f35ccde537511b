"""The jobs: rentals, search, payments, rides, sales and documents."""
