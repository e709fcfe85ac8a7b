"""Published boundary files."""

import pytest

from delayscope.plans.boundaries import load_boundary_file

RING = "[[0.123456789012, 1], [2, 3],\n [4, 5], [0.123456789012, 1]]"


def test_features_in_file_order(spark, tmp_path):
    file = tmp_path / "states.json"
    file.write_text(f"""{{"type": "FeatureCollection", "features": [
      {{"type": "Feature", "properties": {{"regiao": "x", "UF": "sp", "uf": "long"}}, "geometry": {{"type": "Polygon",
        "coordinates": [{RING}]}}}},
      {{"type": "Feature", "properties": {{"sigla": "RJ", "nome": "Rio"}}, "geometry": null}}]}}""")
    first, second = load_boundary_file(spark, str(file)).orderBy("position").collect()
    assert (first.position, first.code, first.type, first.n_points, first.coords[0][0][0]) == (1, "SP", "Polygon", 4, [0.123456789012, 1.0])
    assert tuple(second) == (2, "RJ", "Rio", None, None, None)
    file.write_text("{}")
    with pytest.raises(Exception, match="no list of features"):
        load_boundary_file(spark, str(file)).collect()
