"""The price model: splits, feature encoding, boosted trees and error metrics."""
