"""Business reports and analyses over the shop tables."""
